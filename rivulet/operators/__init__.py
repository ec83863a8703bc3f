"""DataFrame -> DataFrame operators for bounded input.

* ``tokens``: whitespace and word tokenizers with positions.
* ``counts``: final grouped counts and totals.
* ``scan``: running sum / max / min / count in arrival order, skew-proof.
* ``running``: running totals and maxima for bounded or streaming frames alike.
* ``windows``: tumbling and session window aggregates on epoch-millisecond times.
* ``alerts``: threshold alerts and timer follow-ups.
* ``reduce``: running and windowed folds with a caller's associative Python function.
"""

from rivulet.operators.alerts import delayed_followups, over_limit, threshold_alerts
from rivulet.operators.counts import count_by, total_by
from rivulet.operators.reduce import (
    running_reduce, session_windows, tumbling_windows, window_reduce,
)
from rivulet.operators.running import running_maximum, running_total
from rivulet.operators.scan import running_aggregate
from rivulet.operators.tokens import (
    whitespace_token_column, whitespace_tokens, word_column, word_tokens,
)
from rivulet.operators.windows import session_aggregate, sessionize, tumbling_aggregate

__all__ = [
    "delayed_followups", "over_limit", "threshold_alerts", "count_by", "total_by",
    "running_reduce", "session_windows", "tumbling_windows", "window_reduce",
    "running_aggregate", "running_maximum", "running_total", "whitespace_token_column", "whitespace_tokens", "word_column",
    "word_tokens", "session_aggregate", "sessionize", "tumbling_aggregate",
]
