"""Ready-to-run jobs. Each public function takes ``(spark, data_dir)``, reads the input
tables of ``data_dir``, runs one job and returns its result as a DataFrame. Jobs that
publish tables write them to the session's :class:`~tillroll.sources.tables.TableStore`
and return what they read back."""
