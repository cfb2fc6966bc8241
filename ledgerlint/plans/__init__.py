"""Jobs: each public function takes (spark, base) where ``base`` is the folder holding the
register tables as ``<name>.parquet``, and returns a lazy DataFrame."""
