"""DataFrame transformations. They are independent of storage paths, so batch and streaming jobs share them."""
