"""Readers and writers for declared tables, landing files, requests and stored datasets."""
