"""Text preprocessing for language model training: cleaning, deduplication, labelling and packing.

Operators take a DataFrame with `doc_id` and `text`. The rest of the library does not use them.
"""
