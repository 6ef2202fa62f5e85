"""Readers and writers: Parquet tables, delimited and LIBSVM text, directory trees, images and CSV matrices."""
