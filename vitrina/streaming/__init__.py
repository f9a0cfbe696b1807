"""Structured Streaming jobs over the order feed, the account feed and cart documents."""
