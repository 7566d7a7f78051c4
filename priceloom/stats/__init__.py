"""Descriptive statistics, confidence intervals and hypothesis tests over all scraped prices."""
