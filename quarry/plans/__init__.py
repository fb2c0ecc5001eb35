"""Named jobs. Each takes ``(spark, folder)``, reads its input tables from
``folder`` (one ``<table>.parquet`` each) and returns its result DataFrame.
Jobs that also write output put it in a fresh folder under the shared work
folder unless an output path is given.
"""
