"""Messages that don't follow their format end in quarantine or give nulls, never an error. All are made up."""

import datetime as dt

import pytest
from playrank.operators import fleet as fl
from playrank.operators.registry import patch_rows

MESSAGES = "msg_id bigint, channel string, payload string, received_at timestamp"
GOOD = '"pileCode":"A","runSta":"0002","time":1514764800000'
NOW = dt.datetime(2018, 1, 1)


def status(spark, payloads):
    rows = [(i, "pile.status", p, NOW) for i, p in enumerate(payloads)]
    return {r.msg_id: r for r in fl.status_messages(spark.createDataFrame(rows + rows[:1], MESSAGES)).collect()}


def test_status_reasons(spark):
    cases = [
        ("{" + GOOD + "}", None), ("{" + GOOD + "} ", None), ("{" + GOOD + "} xx", "bad json"), ("{" + GOOD + "} {}", "bad json"),
        ("{" + GOOD + "},{" + GOOD + "}", "bad json"), ("[{" + GOOD + "}]", "bad json"), ("", "bad json"), ("null", "bad json"),
        ('{"pileCode":12,"runSta":"0002","time":1}', "no device"), ('{"runSta":"0002","time":1}', "no device"),
        ('{"pileCode":"A","runSta":"9","time":1}', "bad status"), ('{"pileCode":"A","runSta":"0002","time":99999999999999999}', "no time"),
        ('{"pileCode":"A","runSta":"0002","time":"99999999999999999999999"}', "no time"), ('{"pileCode":"A","runSta":"0002","time":1.5}', "no time"),
    ]
    found = status(spark, [p for p, _ in cases])
    assert [found[i].reason for i in range(len(cases))] == [reason for _, reason in cases]
    assert all((found[i].payload is None) == (reason is None) for i, (_, reason) in enumerate(cases))


@pytest.mark.parametrize(("text", "value"), [("-5", -5), ('"7"', 7), ("7.5", None), ('"x"', None), ("null", None)])
def test_soc(spark, text, value):
    assert status(spark, ["{" + GOOD + f',"soc":{text}' + "}"])[0].soc == value


def test_alarm_values(spark):
    payload = ('{"chargingPileNum":"A","chargingPileInterfaceNum":"2","faultStatus":7,"indexValue":[{"3":"4"}],'
               '"status":1,"sampTime":"1514764800","value":99999}')
    late = '{"chargingPileNum":"B","sampTime":99999999999999999}'
    rows = [(1, "pile.alarm", payload, NOW), (1, "pile.alarm", payload, NOW), (2, "pile.alarm", late, NOW), (3, "pile.alarm", "{", NOW)]
    one, two = fl.decode_alarms(spark.createDataFrame(rows, MESSAGES)).orderBy("msg_id").collect()
    assert one.asDict() == {"msg_id": 1, "device": "A", "interface_num": 2, "fault_status": "7", "warning_status": None,
                            "index_value": [{3: 4}], "status": 1, "samp_time": NOW, "fault_warning_num": None,
                            "index_num": None, "value": None}
    assert (two.device, two.samp_time) == ("B", None)


def test_state_documents(spark):
    state = spark.createDataFrame([("A", 2, None, NOW, 5)], "device string, status int, soc int, event_time timestamp, msg_id bigint")
    row = fl.state_documents(state).first()
    assert row.key == "A"
    assert row.value == '{"device":"A","status":2,"soc":null,"event_time":"2018-01-01T00:00:00.000000Z","msg_id":5}'


def test_latest_state_shuffles_devices_only(spark):
    events = fl.decode_status(spark.createDataFrame([], MESSAGES), once=False)
    plan = fl.latest_state(events)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(device" in plan and "hashpartitioning(msg_id" not in plan


def test_unreadable_number_keeps_the_old_value(spark):
    base = spark.createDataFrame([("A", "old", 7.0)], "device_code string, name string, cap double")
    change = [(1, "pile", "edit", "A", '{"name":"new","cap":"n/a"}', NOW)]
    changes = spark.createDataFrame(change, "change_id bigint, entity string, op string, entity_key string, payload string, changed_at timestamp")
    row = patch_rows(base, changes, "pile", "device_code", ["name", "cap"], {"cap": "double"}).first()
    assert (row["name"], row["cap"], row["patched"]) == ("new", 7.0, True)
