"""Readers for the jobs' inputs and writers for their text outputs."""
