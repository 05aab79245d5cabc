"""Write small hand-made tables as a feed folder, so the reports run on them unchanged."""


def write_feeds(spark, folder, tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
