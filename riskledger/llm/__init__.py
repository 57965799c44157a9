"""Operators for preparing text corpora for language-model training:
fixity audits, deduplication, tokenisation, packed token files, URL and
toxicity filters, similarity joins and benchmark decontamination."""
