"""Batch processing of dispatch, sales and import requests.

Processing is set-based, but always equivalent to applying requests sequentially in `request_id`
order. The id acts as a logical timestamp: the earlier changes visible to a request are found by
joining to the accepted requests and comparing ids.
"""
