"""Structured Streaming jobs that keep stored tables up to date.

Payments can be posted days or years late and duplicates can arrive arbitrarily far apart, so no
job uses a watermark. Results are independent of arrival order and micro-batch boundaries.
"""
