"""Pure-Python reference parsers for messages and CSV lines, used to verify the Spark expressions."""

import json
import re
from datetime import UTC, datetime, timedelta

from eventferry.schemas import TEXT_FIELDS

LOCAL_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?"
NULL_EVENT = (None,) * 7


class NumberLiteral:
    """The original text of a JSON number that is not a plain integer."""

    def __init__(self, spelling):
        self.spelling = spelling


def parse_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            text,
            parse_constant=reject_constant,
            parse_float=NumberLiteral,
            parse_int=lambda s: NumberLiteral(s) if s == "-0" else int(s),
        )
    except ValueError:
        return None


def parse_timestamp(text, zone=""):
    if isinstance(text, datetime):
        return text
    if not (
        isinstance(text, str)
        and re.fullmatch(LOCAL_TIMESTAMP_PATTERN + zone, text, re.ASCII)
    ):
        return None
    try:
        timestamp = datetime.fromisoformat(text if zone else text + "Z")
    except ValueError:
        return None
    return (
        timestamp.astimezone(UTC)
        if abs(timestamp.utcoffset()) <= timedelta(hours=18)
        else None
    )


def parse_event_object(payload):
    def to_text(value):
        return value if value is None or isinstance(value, str) else compact_json(value)

    event_id, name, label, category, item_id = (
        to_text(payload.get(field)) for field in TEXT_FIELDS
    )
    quantity = payload.get("item_quantity")
    if isinstance(quantity, NumberLiteral) and quantity.spelling == "-0":
        quantity = 0
    if type(quantity) is not int or not -(2**31) <= quantity < 2**31:
        quantity = None
    event_time = parse_timestamp(payload.get("event_time"))
    return (
        event_id,
        name,
        label and label.replace("_", " "),
        category,
        item_id,
        quantity,
        event_time,
    )


def compact_json(value):
    if isinstance(value, list):
        return f"[{','.join(map(compact_json, value))}]"
    if isinstance(value, dict):
        return f"{{{','.join(f'{compact_json(key)}:{compact_json(member)}' for key, member in value.items())}}}"
    return (
        value.spelling
        if isinstance(value, NumberLiteral)
        else json.dumps(value, ensure_ascii=False)
    )


def parse_event(value):
    payload = parse_json((value or b"").decode("utf-8", "replace"))
    return parse_event_object(payload) if isinstance(payload, dict) else NULL_EVENT


def validate_event(payload):
    """Return the event for a parsed message, or None if it fails validation."""
    if not isinstance(payload, dict):
        return None
    event = event_id, *_, quantity, event_time = parse_event_object(payload)
    parsed_fields = {"item_quantity": quantity, "event_time": event_time}
    has_parse_error = any(
        payload.get(key) is not None and value is None
        for key, value in parsed_fields.items()
    )
    return event if event_id and not has_parse_error else None


def decode_utf8(value):
    try:
        return value.decode()
    except UnicodeDecodeError:
        return None


def is_valid_payload(value):
    return validate_event(parse_json(decode_utf8(value or b"") or "")) is not None


def repair_event(value):
    payload = parse_json(decode_utf8(value or b"") or (value or b"").decode("latin-1"))
    if isinstance(payload, list) and len(payload) == 1:
        payload = payload[0]
    elif isinstance(payload, str):
        payload = parse_json(payload)
    if not isinstance(payload, dict):
        return None
    payload = {
        re.sub("[A-Z]", lambda match: match[0].lower(), key): item
        for key, item in payload.items()
    }
    quantity = payload.get("item_quantity")
    event_time = payload.get("event_time")
    if isinstance(quantity, str) and re.fullmatch(r"[+-]?[0-9]+", quantity):
        quantity = int(quantity)
    event_time = parse_timestamp(event_time, zone=r"(Z|[+-]\d\d:[0-5]\d)") or event_time
    return validate_event(
        {**payload, "item_quantity": quantity, "event_time": event_time}
    )


def parse_csv_line(line):
    """Parse a CSV line character by character and return its fields, or None if the quoting is malformed."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "closed" if character == '"' else state
            fields[-1] += character.strip('"')
        elif character == ",":
            fields.append("")
            state = "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif state == "closed":
            return None
        else:
            fields[-1] += character
            state = "plain"
    return None if state == "quoted" else fields
