"""Ready-made jobs. Each takes a SparkSession and the folder holding the input
tables (one Parquet file per table), runs one piece of the cinema analytics
workflow, and returns a DataFrame. Jobs that store tables write them under a
fresh folder inside the shared storage root (see ``marquee.session``) and
return what they read back."""
