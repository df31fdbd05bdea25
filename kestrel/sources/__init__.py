"""Readers: stored tables, text files, CSV tables, JSON envelopes, sockets and Kafka."""
