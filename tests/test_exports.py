"""The masked customer export compared with its SQL statement."""

from __future__ import annotations

import pytest

from innsight.plans import exports
from tests.compare import assert_same_rows
from tests.conftest import duck_for


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_customer_export_matches_sql(spark, sf_dir, odd_dir, which):
    folder = sf_dir if which == "sf" else odd_dir
    assert_same_rows(exports.customer_export(spark, folder, "made up"), duck_for(folder),
                     exports.CUSTOMER_EXPORT_SQL.replace("{key}", "made up"))


def test_export_hides_personal_columns(spark, sf_dir):
    cols = set(exports.customer_export(spark, sf_dir, "made up").columns)
    assert not cols & {"email", "phone", "password_hash", "address", "id_number", "first_name", "last_name"}
