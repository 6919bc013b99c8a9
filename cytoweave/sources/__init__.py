"""Readers and writers: input tables, text files, published outputs and scratch tables."""
