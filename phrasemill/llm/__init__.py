"""Training data preparation for language models: deduplication, scanning, filtering, token counting and mixing.

The rest of the library does not depend on this package.
"""
