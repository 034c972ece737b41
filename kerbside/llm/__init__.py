"""Text corpus preparation for language model training. Nothing else in Kerbside depends on this package."""
