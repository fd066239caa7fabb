"""Retail chain analytics: the sales mart, its reports, store segments and revenue models."""
