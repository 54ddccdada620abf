"""Rule-driven data quality for Spark tables and streams."""

from rowgate.operators.decoding import decode_payloads
from rowgate.operators.scoring import NullPolicy, add_verdicts, score_rows
from rowgate.plans.routing import Router, route_table
from rowgate.plans.suggestion import suggest_rules
from rowgate.plans.validation import find_faults, judge_table, validate
from rowgate.rules import Rule, RuleError, RuleSet, expect
from rowgate.sources.layers import Lake
from rowgate.sources.messages import FileSource, TopicSource
from rowgate.sources.rule_files import load_rules, save_rules
from rowgate.streaming.batches import MessageStream
from rowgate.streaming.routing import route_messages

__all__ = [
    "FileSource",
    "Lake",
    "MessageStream",
    "NullPolicy",
    "Router",
    "Rule",
    "RuleError",
    "RuleSet",
    "TopicSource",
    "add_verdicts",
    "decode_payloads",
    "expect",
    "find_faults",
    "judge_table",
    "load_rules",
    "route_messages",
    "route_table",
    "save_rules",
    "score_rows",
    "suggest_rules",
    "validate",
]
