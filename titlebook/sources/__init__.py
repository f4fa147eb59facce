"""Readers for text folders, typed files, uploads and count files."""
