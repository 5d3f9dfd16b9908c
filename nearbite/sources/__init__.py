"""Readers that apply declared input schemas, and writers for job outputs."""
