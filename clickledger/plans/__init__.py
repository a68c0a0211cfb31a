"""Batch jobs that read an input directory and publish tables and CSV exports.

Every job takes ``(spark, input_dir, output_dir=None, ...)`` and returns its main result. If
``output_dir`` is omitted, it writes to a new directory under the cluster's shared checkpoint
directory.
"""
