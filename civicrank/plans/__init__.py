"""Ready-made jobs over a data folder.

Every public job takes ``(spark, data_dir)`` - the folder holding the stored
tables - and returns a DataFrame.  Jobs that publish a table (indicators,
quarantines, ingests) write it under a fresh folder of the shared checkpoint
location and return what they wrote.
"""
