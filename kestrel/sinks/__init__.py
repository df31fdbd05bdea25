"""Writers: text and CSV part files, JDBC append and upsert, Kafka, a search index, the console."""
