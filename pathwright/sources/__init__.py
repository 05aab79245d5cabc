"""Reading and writing: raw feeds, CSV exports, the day-partitioned lake and the warehouse."""
