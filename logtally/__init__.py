"""logtally: web-server access-log analytics on Spark.

Raw access-log lines from many servers and sites become a typed request
table partitioned by site and day. From that table the library builds the
seven traffic reports (traffic by hour, top clients by requests and bytes,
top external referrers, and the most requested, heaviest and slowest pages)
for a day, a Sunday-to-Saturday week or a calendar month, keeps the table
current with repeatable imports, late-file re-imports and retention, and adds
approximate, streaming and behavioural analyses over the same requests.

Every job is a Spark DataFrame plan built from Spark's own functions; the
per-site and per-server configuration tables are the only data read on the
driver, and only after their size has been checked.
"""

__version__ = "0.1.0"
