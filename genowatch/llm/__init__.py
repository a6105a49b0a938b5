"""Operators for preparing text corpora for language-model training: quality
rules, language and toxicity scoring, deduplication, benchmark
decontamination, main-text extraction, language-model scoring, token storage
and sequence packing. The named queries over a folder of tables are in
:mod:`genowatch.llm.queries`."""
