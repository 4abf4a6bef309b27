"""Publishing tables and views into layer namespaces."""

import uuid

from civicledger.sources import catalog


def test_publish_replaces_table_and_view_follows(spark):
    env = "t" + uuid.uuid4().hex[:8]
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string")
    catalog.publish_table(spark, first, env, "silver", "things")
    view = catalog.publish_view(spark, env, "gold", "big_things", f"SELECT * FROM `{env}_silver`.`things` WHERE id > 1")
    assert [tuple(r) for r in view.collect()] == [(2, "b")]

    same_schema = spark.createDataFrame([(3, "c")], "id bigint, v string")
    catalog.publish_table(spark, same_schema, env, "silver", "things")
    assert [tuple(r) for r in spark.table(f"{env}_gold.big_things").collect()] == [(3, "c")]

    new_schema = spark.createDataFrame([(4, "d", 1.5)], "id bigint, v string, w double")
    table = catalog.publish_table(spark, new_schema, env, "silver", "things")
    assert table.columns == ["id", "v", "w"] and table.count() == 1


def test_default_namespace_without_layer(spark):
    env = "t" + uuid.uuid4().hex[:8]
    table = catalog.publish_table(spark, spark.range(3), env, None, "numbers")
    assert catalog.namespace(env, None) == env
    assert table.count() == 3
