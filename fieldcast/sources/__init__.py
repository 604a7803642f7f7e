"""Readers and writers: tables, weather payloads, files, images and fetchers."""
