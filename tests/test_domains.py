"""Domain jobs fed by caller-supplied tables: rules on small inputs.

Every row here (names, addresses, log lines, users) is made up for the tests.
"""

from __future__ import annotations

from tessera.plans import apps, patches, people, places, retail, social, weblogs


def _df(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_conversion_rate_truncates(spark):
    # 5 purchases out of 24 advertisements: 20.8% truncates to 20, not above 20
    rows = [("2020/01/01-10:00:00", "u", "i1", k < 5, 1.0) for k in range(24)]
    ads = _df(spark, rows, "timestamp string, username string, item_id string, purchased boolean, price double")
    assert retail.item_conversion_rate(ads).count() == 0
    assert retail.item_conversion_rate(ads, truncate=False).count() == 1


def test_patchless_system_servers_once_each(spark):
    servers = _df(spark, [("a", "os1", "m"), ("b", "os1", "m"), ("c", "os2", "m")], "server_id string, os string, model string")
    patches_df = _df(spark, [("p1", "2022/01/01", "os2")], "patch_id string, release_date string, os string")
    applied = _df(spark, [("p1", "c", "2022/01/02")], "patch_id string, server_id string, date string")
    got = sorted(r.server_id for r in patches.fully_patched_servers(servers, patches_df, applied).collect())
    assert got == ["a", "b", "c"]


def test_fully_patched_means_every_patch(spark):
    servers = _df(spark, [("twice", "os", "m"), ("all", "os", "m")], "server_id string, os string, model string")
    patches_df = _df(spark, [("p1", "2022/01/01", "os"), ("p2", "2022/01/01", "os")],
                     "patch_id string, release_date string, os string")
    applied = _df(spark, [("p1", "twice", "2022/01/02"), ("p1", "twice", "2022/01/03"), ("p1", "all", "2022/01/02"),
                          ("p2", "all", "2022/01/02"), ("other", "all", "2022/01/02"),
                          *[("p1", "unknown", f"2022/02/0{k}") for k in range(1, 6)]],
                  "patch_id string, server_id string, date string")
    assert [r.server_id for r in patches.fully_patched_servers(servers, patches_df, applied).collect()] == ["all"]
    assert [r.server_id for r in patches.most_patched_servers(applied, servers).collect()] == ["all"]


def test_followers_are_counted_for_users_only(spark):
    vertices = _df(spark, [("a", "A", 20, "user"), ("b", "B", 40, "user"), ("t", "T", 0, "topic")],
                   "id string, name string, age int, entityType string")
    edges = _df(spark, [("a", "b", "follow"), ("a", "t", "follow"), ("b", "t", "follow")],
                "src string, dst string, linktype string")
    assert [tuple(r) for r in social.most_followed(vertices, edges).collect()] == [("b", 1)]


def test_latest_action_ties_by_action_text(spark):
    actions = _df(spark, [("u", "a1", "2022/01/01-10:00:00", "Remove"), ("u", "a1", "2022/01/01-10:00:00", "Install"),
                          ("v", "a1", "2022/01/01-10:00:00", "Remove")],
                  "user_id string, app_id string, timestamp string, action string")
    users = _df(spark, [("u", "Italy"), ("v", "Italy")], "user_id string, nationality string")
    assert [r.user_id for r in apps.users_with_most_installed_apps(actions, users).collect()] == ["u"]


def test_friend_motifs_count_paths(spark):
    edges = _df(spark, [("a", "b", "friend"), ("b", "a", "follow"), ("b", "a", "friend"),
                        ("c", "d", "friend"), ("e", "f", "friend"), ("f", "e", "friend")],
                "src string, dst string, linktype string")
    got = sorted(tuple(r) for r in social.unreciprocated_friends(edges).collect())
    # b is a friend back of a, f of e; d has no edge back
    assert got == [("c", "d")]


def test_neighbour_aggregate_omits_zeros(spark):
    vertices = _df(spark, [("a", "A", 20, "user"), ("b", "B", 40, "user"), ("c", "C", 30, "user")],
                   "id string, name string, age int, entityType string")
    edges = _df(spark, [("a", "c", "friend"), ("a", "b", "friend"), ("b", "a", "follow"), ("c", "b", "x")],
                "src string, dst string, linktype string")
    assert [tuple(r) for r in social.neighbour_aggregate(vertices, edges).collect()] == [("a", 1), ("b", 1)]


def test_age_bands_and_names(spark):
    profiles = _df(spark, [("Ann", "Lee", 29), ("Bo", "Ray", 30)], "name string, surname string, age int")
    assert [r.rangeage for r in people.derive_age_band(profiles).collect()] == ["[20-29]", "[30-39]"]
    assert [r.name_surname for r in people.derive_full_name(profiles).collect()] == ["Ann Lee", "Bo Ray"]


def test_country_mean_is_over_readings(spark):
    # A has 3 readings at 30, B one at 10: country mean 25, not 20 -> A is not 5 above
    temps = _df(spark, [("2015/07/01", "A", "X", 30.0, 1.0)] * 3 + [("2015/07/01", "B", "X", 10.0, 1.0)],
                "date string, city string, country string, max double, min double")
    assert places.cities_hotter_than_country(temps).count() == 0


def test_client_ip_is_text_before_separator(spark):
    logs = _df(spark, [("1.2.3.4 - - [x] google",), ("1.2.3.4 - - [y] google",), ("5.6.7.8 - - [z] bing",)], "line string")
    assert [r.ip for r in weblogs.distinct_client_ips(logs).collect()] == ["1.2.3.4"]
