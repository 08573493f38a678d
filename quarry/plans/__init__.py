"""Jobs over the input tables: each public function takes (spark, folder) and returns a DataFrame."""
