"""JDBC credentials come from the session configuration, never from code."""

from ruletag.sources.jdbc import CONF_PREFIX, jdbc_properties


def test_properties_from_configuration(spark):
    # Made-up credentials for the test.
    spark.conf.set(CONF_PREFIX + "user", "reader")
    spark.conf.set(CONF_PREFIX + "password", "not-a-real-secret")
    try:
        props = jdbc_properties(spark)
        assert props["user"] == "reader" and props["password"] == "not-a-real-secret"
        assert "driver" not in props
    finally:
        spark.conf.unset(CONF_PREFIX + "user")
        spark.conf.unset(CONF_PREFIX + "password")
    assert jdbc_properties(spark) == {}
