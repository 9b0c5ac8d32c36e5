"""Generate command-line options from a plan's keyword parameters and type annotations."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import UnionType
from typing import get_args, get_origin, get_type_hints

_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Mapping: json.loads,
}


def add_options(parser: argparse.ArgumentParser, plan: Callable) -> None:
    """Add an option for each plan parameter with a default. Dataclass defaults expand to one option per field."""
    type_hints = get_type_hints(plan)
    for name, default in _get_parameter_defaults(plan).items():
        if dataclasses.is_dataclass(default):
            for field, field_type in get_type_hints(type(default)).items():
                _add_option(parser, field, field_type, getattr(default, field))
        else:
            _add_option(parser, name, type_hints[name], default)


def get_plan_kwargs(args: argparse.Namespace, plan: Callable) -> dict:
    """Build the plan's keyword arguments from parsed options. A list option without values becomes ``None``."""
    options = {
        name: None if value == [] else value for name, value in vars(args).items()
    }

    def resolve_value(name: str, default):
        if dataclasses.is_dataclass(default):
            return type(default)(
                **{
                    field.name: options[field.name]
                    for field in dataclasses.fields(default)
                }
            )
        return options[name]

    return {
        name: resolve_value(name, default)
        for name, default in _get_parameter_defaults(plan).items()
    }


def _get_parameter_defaults(plan: Callable) -> dict:
    parameters = inspect.signature(plan).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _add_option(parser: argparse.ArgumentParser, name: str, type_hint, default) -> None:
    if isinstance(type_hint, UnionType):
        type_hint = get_args(type_hint)[0]
    if type_hint is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(type_hint) in (Sequence, tuple):
        element_type = get_args(type_hint)[0]
        kwargs = {"nargs": "*", "type": _PARSERS.get(element_type, element_type)}
    else:
        kwargs = {"type": _PARSERS.get(get_origin(type_hint) or type_hint, type_hint)}
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        help="default: %(default)s",
        **kwargs,
    )
