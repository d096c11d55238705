"""cardwright: a Spark-native catalogue pipeline for collectible cards.

Delivered JSON batches are ingested, migrated from older layouts, normalized,
validated and merged into one uniquely keyed inventory; listings, marketplace
feeds and portal payloads are derived from that inventory.  Every step is a
``DataFrame -> DataFrame`` function so that Catalyst plans the whole chain.
"""

__version__ = "0.1.0"
