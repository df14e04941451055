"""Operators for preparing text corpora for language-model training.

Filtering, deduplication, decontamination, redaction, extraction and packing of
documents, each as a Spark job over whole tables.
"""
