"""Preparing text corpora for language-model training: deduplication, decontamination,
quality filtering, extraction from web pages, and tokenisation, each as a Spark job."""
