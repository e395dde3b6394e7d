"""Column helpers and small per-row codecs: key hashing for repeatable
selection, UTC time arithmetic, a PNG reader and a baseline JPEG encoder."""
