"""Viral-genome surveillance warehouse on Spark.

Loads delivered variant-call and depth files, cleans run metadata and weekly
case counts, assigns every sequencing run a lineage from its defining
mutations, and answers the surveillance questions (lineage share by country
and day, sequencing rate per reported case, mutation searches) as DataFrame
jobs over Parquet.

Layout:

* ``functions``  column-level helpers that stay inside Catalyst expressions
  (file names, ISO weeks, mutation names), plus two DataFrame building
  blocks: dense integer keys and the size-checked dimension join;
* ``sources``    readers that turn deliveries into typed rows: the tar-archive
  data source, VCF records, depth arrays, run reports, definition, lookup and
  primer files;
* ``operators``  DataFrame -> DataFrame jobs, one per warehouse step, plus the
  row-rule checker that quarantines rows breaking key and domain rules;
* ``plans``      end-to-end jobs over a folder of input tables, plus the
  storage layer that appends loads and publishes derived tables;
* ``streaming``  Structured Streaming drivers for the drop folder and the
  refresh trigger.
"""

__version__ = "0.1.0"
