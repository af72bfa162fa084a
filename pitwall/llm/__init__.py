"""Operators and jobs for preparing text corpora: tokenizing, language and
toxicity scoring, language models, extraction, near-duplicate detection,
decontamination and web-archive repair."""
