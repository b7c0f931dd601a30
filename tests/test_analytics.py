import pytest

from takeover_watch.plans import analytics as P
from tests.helpers import assert_same, duck

CASES = [
    ("new_device_logins", P.NEW_DEVICE_LOGINS_SQL),
    ("failed_login_bursts", P.FAILED_LOGIN_BURSTS_SQL),
    ("success_after_failures", P.SUCCESS_AFTER_FAILURES_SQL),
    ("impossible_travel", P.IMPOSSIBLE_TRAVEL_SQL),
    ("version_downgrade_logins", P.VERSION_DOWNGRADE_LOGINS_SQL),
    ("password_spray_sources", P.PASSWORD_SPRAY_SOURCES_SQL),
    ("carrier_switch_logins", P.CARRIER_SWITCH_LOGINS_SQL),
    ("login_sessions", P.LOGIN_SESSIONS_SQL),
    ("user_rolling_7day_features", P.USER_ROLLING_7DAY_FEATURES_SQL),
    ("login_city_counts", P.LOGIN_CITY_COUNTS_SQL),
    ("unfamiliar_city_logins", P.UNFAMILIAR_CITY_LOGINS_SQL),
    ("device_account_components", P.DEVICE_ACCOUNT_COMPONENTS_SQL),
    ("address_account_components", P.ADDRESS_ACCOUNT_COMPONENTS_SQL),
    ("flagged_day_timeline", P.FLAGGED_DAY_TIMELINE_SQL),
    ("message_throughput", P.MESSAGE_THROUGHPUT_SQL),
    ("broker_peak_load", P.BROKER_PEAK_LOAD_SQL),
    ("consumer_backlog", P.CONSUMER_BACKLOG_SQL),
    ("bronze_duplicate_report", P.BRONZE_DUPLICATE_REPORT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, medium, name, sql):
    assert_same(getattr(P, name)(spark, medium), duck(medium), sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, name, sql):
    assert_same(getattr(P, name)(spark, odd), duck(odd), sql)
