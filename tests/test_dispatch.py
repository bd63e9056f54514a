import pytest

from haulkit.jobs import dispatch as jobs
from tests.oracle import assert_same

CASES = [
    ("dispatch_equipment", jobs.EQUIPMENT_REGISTER_SQL),
    ("dispatch_equipment_status", jobs.EQUIPMENT_STATUS_SQL),
    ("dispatch_delay_reasons", jobs.DELAY_REASONS_SQL),
    ("dispatch_shovel_buckets", jobs.SHOVEL_BUCKETS_SQL),
    ("dispatch_material", jobs.MATERIAL_SQL),
    ("dispatch_truck_loads", jobs.TRUCK_LOADS_SQL),
    ("dispatch_truck_dumps", jobs.TRUCK_DUMPS_SQL),
    ("dispatch_enum", jobs.ENUM_SQL),
    ("dispatch_shift_info", jobs.SHIFT_INFO_SQL),
    ("dispatch_person", jobs.PERSON_SQL),
    ("dispatch_crew", jobs.CREW_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_dispatch_matches_sql(spark, sf001, name, sql):
    df = getattr(jobs, name)(spark, sf001)
    assert assert_same(df, sf001, sql) > 0
