"""Audit jobs over stored input tables.  Each public function takes a Spark
session and the folder holding the input tables, and returns a lazy
DataFrame; jobs that write results take an output folder as well."""
