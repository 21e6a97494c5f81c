"""Snapshots over JDBC: all rows, read in parallel key ranges (embedded in-memory Derby)."""

import uuid

from pyspark.sql import functions as F

from starmart.sources.jdbc import JdbcSource, extract_table


def test_snapshot_reads_every_row_in_ranges(spark):
    url = f"jdbc:derby:memory:snap{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    rows = spark.range(0, 1000).select(
        F.col("id").alias("shipper_id"),
        F.concat(F.lit("Carrier "), F.col("id").cast("string")).alias("company_name"),
        F.when(F.col("id") % 7 == 0, F.lit(None)).otherwise(F.lit("555-0100")).alias("phone"),
        F.unhex(F.lit("0aff")).alias("logo"),
    )
    rows.write.jdbc(url, "SHIPPERS", mode="overwrite", properties=props)
    source = JdbcSource(url, props, partition_columns={"shippers": "shipper_id"}, num_partitions=4,
                        table_names={"shippers": "SHIPPERS"})
    df = extract_table(spark, source, "shippers")
    assert df.rdd.getNumPartitions() == 4
    got = sorted((r[0], r[1], r[2], bytes(r[3])) for r in df.collect())
    want = sorted((r[0], r[1], r[2], bytes(r[3])) for r in rows.collect())
    assert got == want


def test_table_without_key_is_read_whole(spark):
    url = f"jdbc:derby:memory:snap{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    spark.range(5).select(F.col("id").alias("x")).write.jdbc(url, "NOTES", properties=props)
    source = JdbcSource(url, props, partition_columns={}, text_partition_columns={}, table_names={"customers": "NOTES"})
    assert extract_table(spark, source, "customers").count() == 5


def test_full_refresh_from_a_database(spark, sf0001, work_dir):
    from collections import Counter

    from starmart.plans import refresh
    from starmart.schemas import TABLES
    from starmart.sources.tables import read_source
    from starmart.sources.warehouse import Warehouse

    url = f"jdbc:derby:memory:src{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    for t in TABLES:
        # Text keys are declared VARCHAR as in the source database (the default mapping is CLOB).
        types = {"customers": "customer_id VARCHAR(5)"}.get(t)
        writer = read_source(spark, sf0001, t).write
        if types:
            writer = writer.option("createTableColumnTypes", types)
        writer.jdbc(url, f"SRC_{t.upper()}", properties=props)
    source = JdbcSource(url, props, num_partitions=3, table_names={t: f"SRC_{t.upper()}" for t in TABLES})
    refresh.full_refresh(spark, source, work_dir, "jdbc_db", fail=False)
    wh = Warehouse(spark, f"{work_dir}/warehouse", "jdbc_db")
    for t in ["orders", "employees", "categories"]:
        src = read_source(spark, sf0001, t)
        src = src.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if d == "string" else F.col(c) for c, d in src.dtypes])
        assert Counter(map(tuple, wh.table(f"stg_{t}").collect())) == Counter(map(tuple, src.collect())), t


def test_text_keys_are_read_in_covering_ranges(spark):
    from starmart.sources.jdbc import text_range_predicates

    url = f"jdbc:derby:memory:txt{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    # Invented codes, including lower case, digits, a blank-led code and a null.
    codes = ["QAAAA", "QBBBB", "MMMMM", "ZZZZZ", "abcde", "12345", " QUIC", None, "NNNNN", "A"]
    rows = spark.createDataFrame([(c, f"Company {i}") for i, c in enumerate(codes)], "customer_id string, company_name string")
    rows.where("customer_id IS NOT NULL").write.option("createTableColumnTypes", "customer_id VARCHAR(5)").jdbc(
        url, "CUSTOMERS", properties=props
    )
    # The null key goes in through plain JDBC; Spark's Derby writer cannot bind a null VARCHAR.
    conn = spark._jvm.java.sql.DriverManager.getConnection(url)
    conn.createStatement().execute("INSERT INTO CUSTOMERS VALUES (NULL, 'Company 7')")
    conn.close()
    source = JdbcSource(url, props, num_partitions=4, table_names={"customers": "CUSTOMERS"})
    df = extract_table(spark, source, "customers")
    assert df.rdd.getNumPartitions() == len(text_range_predicates("customer_id", 4))
    assert sorted(map(tuple, df.collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)
