"""fleetline: fleet analytics on PySpark.

Turns raw extracts of a vehicle register (every field a string, one
``_extracted_at`` per run) into typed staging, a fuel summary, enriched
vehicles, a brand dimension, an incrementally maintained registration fact,
a yearly electrification mart and a type 2 vehicle history, with data-quality
checks throughout. ``fleetline.jobs`` holds one function per job.
"""
