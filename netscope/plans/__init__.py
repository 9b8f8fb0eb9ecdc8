"""The reports: each public function takes ``(spark, data_dir)`` and returns a lazy DataFrame."""
