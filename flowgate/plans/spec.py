"""The JSON spec format and its parsed form.

A spec is ``{"dataflows": [...]}``; each dataflow names ``sources``,
``transformations`` and ``sinks``.  Paths may hold ``${name}`` placeholders that
the caller fills in (for example ``${landing}`` and ``${output}``).
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field, replace

from flowgate.sinks.writers import SinkSpec
from flowgate.sources.readers import SourceSpec


@dataclass(frozen=True)
class StepSpec:
    type: str
    name: str = ""
    params: dict = field(default_factory=dict)

    @property
    def input(self) -> str | None:
        return self.params.get("input")


@dataclass(frozen=True)
class DataflowSpec:
    name: str
    sources: tuple[SourceSpec, ...] = ()
    steps: tuple[StepSpec, ...] = ()
    sinks: tuple[SinkSpec, ...] = ()


@dataclass(frozen=True)
class Spec:
    dataflows: tuple[DataflowSpec, ...] = ()


def _source(d: dict) -> SourceSpec:
    return SourceSpec(d["name"], d["path"], d.get("format", "json"), d.get("schema"), dict(d.get("options", {})))


def _sink(d: dict) -> SinkSpec:
    return SinkSpec(
        input=d["input"],
        name=d.get("name", ""),
        paths=tuple(d.get("paths", ())),
        format=d.get("format", "json"),
        save_mode=d.get("saveMode", "error"),
        options=dict(d.get("options", {})),
        single_file=bool(d.get("singleFile", False)),
    )


def parse_spec(doc: str | dict) -> Spec:
    """Parse a spec document (JSON text or an already loaded dict)."""
    data = json.loads(doc) if isinstance(doc, str) else doc
    flows = []
    for f in data.get("dataflows", []):
        flows.append(
            DataflowSpec(
                name=f["name"],
                sources=tuple(_source(s) for s in f.get("sources", [])),
                steps=tuple(StepSpec(t["type"], t.get("name", ""), dict(t.get("params", {})))
                            for t in f.get("transformations", [])),
                sinks=tuple(_sink(s) for s in f.get("sinks", [])),
            )
        )
    return Spec(tuple(flows))


def _fill(text: str, values: dict[str, str]) -> str:
    for key, value in values.items():
        text = text.replace("${" + key + "}", value)
    return text


def substitute(spec: Spec, values: dict[str, str]) -> Spec:
    """Replace ``${key}`` placeholders in every source and sink path."""
    return Spec(
        tuple(
            replace(
                f,
                sources=tuple(replace(s, path=_fill(s.path, values)) for s in f.sources),
                sinks=tuple(replace(k, paths=tuple(_fill(p, values) for p in k.paths)) for k in f.sinks),
            )
            for f in spec.dataflows
        )
    )
