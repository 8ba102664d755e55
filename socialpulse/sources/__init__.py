"""Readers: typed event tables, raw text logs and message-bus dumps."""
