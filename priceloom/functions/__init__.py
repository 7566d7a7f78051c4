"""Column expressions for JSON, HTML, money, text, time, vectors and probability distributions."""
