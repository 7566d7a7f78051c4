"""Order data: staging models, marts, data tests and operational reports."""
