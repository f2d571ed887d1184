"""Reports on the shop's sessions and events: traffic, audience, products, sales and errors.

Unless noted otherwise, inputs are deduplicated to the first document per key and have UTC
timestamps, as returned by ``Collection.first``.
"""
