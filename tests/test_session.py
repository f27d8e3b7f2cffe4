"""Test that jobs restore the Spark session settings they override."""

import pytest

from erario.session import OPEN_FILES_SETTING, unsorted_writes


def test_setting_is_restored_after_last_overlapping_write(spark, configure):
    configure(OPEN_FILES_SETTING, 3)
    first_context = unsorted_writes(spark)
    first_context.__enter__()
    with pytest.raises(OSError), unsorted_writes(spark):
        first_context.__exit__(None, None, None)
        assert int(spark.conf.get(OPEN_FILES_SETTING)) > 3
        raise OSError
    assert spark.conf.get(OPEN_FILES_SETTING) == "3"
