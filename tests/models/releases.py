"""Pure-Python reference models for chart releases, applying actions sequentially."""

import copy
import json
import operator
import re
from collections import Counter, defaultdict

from tests.models.common import parse_object_or_none
from tests.support.tables import load, load_deduplicated

_NUMBER_PATTERN = "([0-9]{1,9})"
_VERSION_PATTERN = rf"{_NUMBER_PATTERN}\.{_NUMBER_PATTERN}\.{_NUMBER_PATTERN}"
_COMPARISON_OPERATORS = {
    ">=": operator.ge,
    ">": operator.gt,
    "<=": operator.le,
    "<": operator.lt,
}


def deploy_releases(data_dir):
    deployed = get_deployed_values(data_dir)
    revisions = Counter()
    for action in _load_actions(data_dir):
        if not (values := deployed.get(action.action_id)):
            yield action.action_id, None, None, None, None
            continue
        release = (action.namespace_name, action.release_name)
        image = values["image"]
        revisions[release] += 1
        image_ref = image["repository"] + (
            f"@{image['digest']}" if image.get("digest") else f":{image['tag']}"
        )
        yield action.action_id, revisions[release], image_ref, values["service"][
            "port"
        ], values.get("replicaCount")


def get_deployed_values(data_dir):
    """Return the deployed values for each successful action, keyed by action ID."""
    defaults = _load_default_values(data_dir)
    histories = defaultdict(list)
    deployed = {}
    for action in _load_actions(data_dir):
        history = histories[action.namespace_name, action.release_name]
        values = None
        if action.kind == "rollback" and 1 <= (action.target_revision or 0) <= len(
            history
        ):
            values = history[action.target_revision - 1]
        elif (
            action.kind in ("install", "upgrade")
            and (package := (action.chart, action.chart_version)) in defaults
        ):
            base = (
                json.dumps(history[-1])
                if action.reuse_values and history
                else defaults[package]
            )
            values = _merge_layers(_parse_value_layers(action, base))
        if values is not None and not any(_violations(values)):
            history.append(values)
            deployed[action.action_id] = values
    return deployed


def diff_revisions(data_dir):
    deployed = get_deployed_values(data_dir)
    histories = defaultdict(list)
    for action in (
        action for action in _load_actions(data_dir) if action.action_id in deployed
    ):
        release = action.namespace_name, action.release_name
        new = {
            _to_json_pointer(*path): _to_canonical_json(value)
            for path, value in _iter_leaves(deployed[action.action_id], ())
        }
        old = histories[release][-1] if histories[release] else new
        histories[release].append(new)
        for pointer in old | new:
            if old.get(pointer) != new.get(pointer):
                yield action.action_id, *release, len(
                    histories[release]
                ), pointer, old.get(pointer), new.get(pointer)


def revision_history(data_dir):
    histories = defaultdict(list)
    for action in _load_actions(data_dir):
        history = histories[action.namespace_name, action.release_name]
        if action.kind in ("install", "upgrade"):
            history.append((action, action, 0))
        elif action.kind == "rollback" and 1 <= (action.target_revision or 0) <= len(
            history
        ):
            _, source, rollback_depth = history[action.target_revision - 1]
            history.append((action, source, rollback_depth + 1))
    for release, history in histories.items():
        for revision, (action, source, rollback_depth) in enumerate(history, 1):
            lineage = (
                source.action_id,
                rollback_depth,
                source.chart,
                source.chart_version,
            )
            yield action.action_id, *release, revision, *lineage, revision == len(
                history
            )


def merge_layers(data_dir):
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    for action, layers in _iter_deployments(data_dir):
        for path, value in _iter_leaves(_merge_layers(layers) or {}, ()):
            json_type = json_types[type(value)]
            text = {"string": value, "boolean": json.dumps(value)}.get(json_type)
            number = (
                float(len(value) if json_type == "array" else value)
                if json_type in ("array", "number")
                else None
            )
            source = [
                column for column, document in layers if _has_path(document, path)
            ][-1]
            yield action.action_id, _to_json_pointer(
                *path
            ), json_type, text, number, _to_canonical_json(value), source


def validate_documents(data_dir):
    for action, layers in _iter_deployments(data_dir):
        values = _merge_layers(layers)
        for violation in [("", "syntax")] if values is None else _violations(values):
            yield action.action_id, *violation


def configure_dependencies(data_dir):
    defaults = _load_default_values(data_dir)
    layers = defaultdict(list)
    for layer in load_deduplicated(data_dir, "release_values", "layer_id"):
        layers[layer.action_id] += (
            []
            if layer.layer_values is None
            else [parse_object_or_none(layer.layer_values)]
        )
    for subchart in load(data_dir, "release_subcharts"):
        text, patches = (
            defaults.get((subchart.chart, subchart.chart_version), ""),
            layers[subchart.action_id],
        )
        base = {} if text is None else parse_object_or_none(text)
        parent_values = {}
        values = {}
        if base is None or None in patches:
            continue
        for patch in patches:
            apply_merge_patch(parent_values, patch)
        if not _is_subchart_enabled(subchart, parent_values):
            continue
        name = subchart.alias_name or subchart.chart
        global_values = (
            {"global": parent_values["global"]}
            if isinstance(parent_values.get("global"), dict)
            else {}
        )
        for patch in (base, *(patch.get(name) for patch in patches), global_values):
            apply_merge_patch(values, patch if isinstance(patch, dict) else {})
        for path, value in _iter_leaves(values, ()):
            text = (
                value
                if isinstance(value, str)
                else json.dumps(value) if isinstance(value, bool) else None
            )
            number = (
                len(value)
                if isinstance(value, list)
                else float(value) if type(value) in (int, float) else None
            )
            yield subchart.subchart_id, subchart.action_id, name, _to_json_pointer(
                *path
            ), text, number


def _is_subchart_enabled(subchart, parent_values):
    flags = {
        path: value
        for path, value in _iter_leaves(parent_values, ())
        if isinstance(value, bool)
    }
    tag_flags = {flags.get(("tags", tag)) for tag in subchart.tag_list or ()}
    condition = (
        None
        if subchart.condition_path is None
        else tuple(subchart.condition_path.split("."))
    )
    return flags.get(condition, True in tag_flags or False not in tag_flags)


def lock_dependencies(data_dir):
    packages = load(data_dir, "chart_versions")
    for action_id, dep_no, dependency in _iter_enabled_dependencies(data_dir):
        is_valid_range, resolved_version = _resolve_version(
            dependency["chart"], dependency["version_range"], packages
        )
        if dependency["locked_version"] is not None:
            yield action_id, dep_no, dependency["chart"], dependency[
                "locked_version"
            ], "locked"
        else:
            failure_reason = "no_match" if is_valid_range else "bad_range"
            yield action_id, dep_no, dependency["chart"], resolved_version, (
                "resolved" if resolved_version else failure_reason
            )


def match_versions(data_dir):
    packages = load(data_dir, "chart_versions")
    for requirement in {
        (dep["chart"], dep["version_range"])
        for _, _, dep in _iter_enabled_dependencies(data_dir)
    }:
        yield *requirement, *_resolve_version(*requirement, packages)


def apply_merge_patch(target, patch):
    """Apply a JSON merge patch to ``target`` in place."""
    for key, value in patch.items():
        if value is None:
            target.pop(key, None)
        elif isinstance(value, dict):
            if not isinstance(target.get(key), dict):
                target[key] = {}
            apply_merge_patch(target[key], value)
        else:
            target[key] = copy.deepcopy(value)


def _load_actions(data_dir):
    return load_deduplicated(data_dir, "release_actions", "action_id")


def _load_default_values(data_dir):
    packages = load(data_dir, "chart_versions")
    return {
        (package.chart, package.chart_version): package.default_values
        for package in packages
    }


def _iter_deployments(data_dir):
    defaults = _load_default_values(data_dir)
    for action in _load_actions(data_dir):
        if (
            action.kind in ("install", "upgrade")
            and (package := (action.chart, action.chart_version)) in defaults
        ):
            yield action, _parse_value_layers(action, defaults[package])


def _parse_value_layers(action, base):
    file_layers = (("value_files", text) for text in action.value_files or ())
    raw_layers = [
        ("default_values", base),
        ("parent_values", action.parent_values),
        *file_layers,
        ("overrides", action.overrides),
    ]
    return [
        (column, parse_object_or_none(text))
        for column, text in raw_layers
        if text is not None
    ]


def _merge_layers(layers):
    values = {}
    for _, document in layers:
        if document is None:
            return None
        apply_merge_patch(values, document)
    return values


def _iter_leaves(values, path):
    for key, value in values.items():
        yield from (
            _iter_leaves(value, (*path, key))
            if isinstance(value, dict) and value
            else [((*path, key), value)]
        )


def _to_canonical_json(value):
    normalized = (
        int(value) if isinstance(value, float) and value.is_integer() else value
    )
    return json.dumps(normalized, sort_keys=True, separators=(",", ":"))


def _has_path(document, path):
    return (
        not path
        or isinstance(document, dict)
        and path[0] in document
        and _has_path(document[path[0]], path[1:])
    )


def _to_json_pointer(*path):
    return "".join("/" + key.replace("~", "~0").replace("/", "~1") for key in path)


def _violations(values):
    def make_int_validator(maximum):
        def validate(value):
            if type(value) not in (int, float) or value != int(value):
                return "type"
            return "minimum" if value < 1 else "maximum" if value > maximum else None

        return validate

    def make_str_validator(rule=None, predicate=None):
        return lambda value: (
            "type"
            if not isinstance(value, str)
            else rule if rule and not predicate(value) else None
        )

    validate_service_type = make_str_validator(
        "enum", lambda value: value in ("ClusterIP", "NodePort", "LoadBalancer")
    )
    object_schemas = {
        "image": (
            {
                "repository": make_str_validator("minLength", len),
                "tag": make_str_validator("minLength", len),
            },
            {"digest": make_str_validator()},
        ),
        "service": (
            {"port": make_int_validator(65535)},
            {"type": validate_service_type},
        ),
    }
    if rule := make_int_validator(50)(values.get("replicaCount", 1)):
        yield "/replicaCount", rule
    for name, (required, optional) in object_schemas.items():
        if not isinstance(values.get(name), dict):
            yield _to_json_pointer(name), "type" if name in values else "required"
            continue
        yield from (
            (_to_json_pointer(name, key), "required")
            for key in required
            if key not in values[name]
        )
        for key, value in values[name].items():
            if rule := (required | optional).get(key, lambda _: "additionalProperties")(
                value
            ):
                yield _to_json_pointer(name, key), rule


def _iter_enabled_dependencies(data_dir):
    for action in _load_actions(data_dir):
        for dep_no, dependency in enumerate(action.dependencies or (), 1):
            if dependency is not None and dependency["is_enabled"] is not False:
                yield action.action_id, dep_no, dependency


def _resolve_version(chart, version_range, packages):
    in_range = _parse_version_range(version_range or "")
    candidates = [
        (version, package.package_id, package.chart_version)
        for package in packages
        if in_range and package.chart == chart
        if (
            match := re.fullmatch(
                rf"(?s){_VERSION_PATTERN}(?:\+.*)?", package.chart_version
            )
        )
        if in_range(version := tuple(map(int, match.groups())))
    ]
    return in_range is not None, max(candidates)[2] if candidates else None


def _parse_version_range(text):
    for pattern in (
        _VERSION_PATTERN,
        rf"{_NUMBER_PATTERN}\.{_NUMBER_PATTERN}\.x",
        rf"{_NUMBER_PATTERN}\.x\.x",
    ):
        if match := re.fullmatch(pattern, text):
            return lambda version: version[: len(match.groups())] == tuple(
                map(int, match.groups())
            )
    if match := re.fullmatch(f"~{_VERSION_PATTERN}", text):
        min_version = tuple(map(int, match.groups()))
        return lambda version: version[:2] == min_version[:2] and version >= min_version
    bounds = [
        re.fullmatch(rf"([<>]=?){_VERSION_PATTERN}(-0)?", part)
        for part in text.split(" ")
    ]
    if not all(bounds):
        return None
    return lambda version: all(
        _COMPARISON_OPERATORS[bound[1]](
            (*version, 0), (*map(int, bound.group(2, 3, 4)), -1 if bound[5] else 0)
        )
        for bound in bounds
    )
