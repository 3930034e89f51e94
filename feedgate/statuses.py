"""Batched Hadoop ``FileStatus`` lookups.

A Py4J call costs far more than looking up a local file, and threading does not reduce that overhead.
Each Java method is therefore mapped over a whole list in the JVM, and the results are returned as one string.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import cache

from py4j.java_gateway import JavaObject, JVMView

PATH = "Lorg/apache/hadoop/fs/Path;"
STATUS = "Lorg/apache/hadoop/fs/FileStatus;"


def list_folder(
    jvm: JVMView, filesystem: JavaObject, folder: JavaObject
) -> list[tuple[str, bool]]:
    """Return ``(name, is_folder)`` for each entry in a folder."""
    java = _get_jvm_handles(jvm)
    statuses = java.as_list(filesystem.listStatus(folder))
    names = java.join("/", java.each(statuses, java.get_path, java.get_name))
    return (
        list(
            zip(names.split("/"), java.values(statuses, java.is_directory), strict=True)
        )
        if names
        else []
    )


def look_up_files(
    jvm: JVMView, filesystem: JavaObject, locations: Sequence[str]
) -> list[tuple[int, int] | None]:
    """Return ``(size, mtime_ms)`` for each location, or None where no file is found."""
    java = _get_jvm_handles(jvm)
    paths = java.as_list(java.to_paths(java.separator.split("\0".join(locations))))
    statuses = java.each(paths, java.get_status(filesystem))
    fields = (
        java.values(statuses, getter)
        for getter in (java.is_file, java.get_size, java.get_time)
    )
    return [
        (size, mtime) if is_file else None
        for _, is_file, size, mtime in zip(locations, *fields, strict=True)
    ]


class _JvmHandles:
    """JVM classes and method handles, resolved once because resolving them also takes Py4J calls."""

    def __init__(self, jvm: JVMView):
        invoke = jvm.java.lang.invoke
        hadoop = jvm.org.apache.hadoop
        self.handles = invoke.MethodHandles
        self.types = invoke.MethodType
        self.proxies = invoke.MethodHandleProxies
        self.new_list = jvm.java.util.ArrayList
        self.list_of_one = jvm.java.util.Collections.singletonList
        self.join = jvm.java.lang.String.join
        self.separator = jvm.java.util.regex.Pattern.compile("\0")
        self.to_paths = hadoop.util.StringUtils.stringToPath
        self.operator = jvm.java.util.function.UnaryOperator._java_lang_class
        as_list_type = self.types.fromMethodDescriptorString(
            "([Ljava/lang/Object;)Ljava/util/List;", None
        )
        to_list = self.handles.publicLookup().findStatic(
            jvm.java.util.Arrays._java_lang_class, "asList", as_list_type
        )
        self.to_list = self._function(to_list.asFixedArity())

        status = hadoop.fs.FileStatus
        path = hadoop.fs.Path
        self.get_name = self._function(
            self._method(path, "getName", "()Ljava/lang/String;")
        )
        self.get_path = self._function(self._method(status, "getPath", f"(){PATH}"))
        self.is_directory = self._function(self._method(status, "isDirectory", "()Z"))
        self.is_file = self._function(self._method(status, "isFile", "()Z"))
        self.get_size = self._function(self._method(status, "getLen", "()J"))
        self.get_time = self._function(
            self._method(status, "getModificationTime", "()J")
        )

        self.status_at = self._method(
            hadoop.fs.FileSystem, "getFileStatus", f"({PATH}){STATUS}"
        )
        self.not_found = jvm.java.io.FileNotFoundException._java_lang_class
        fallback = self.handles.constant(
            status._java_lang_class, status(0, True, 0, 0, 0, path("/"))
        )
        self.no_file = self.handles.dropArguments(fallback, 0, [self.not_found])

    def get_status(self, filesystem: JavaObject) -> JavaObject:
        """Wrap ``getFileStatus`` to return a placeholder directory status for a missing file."""
        bound_handle = self.status_at.bindTo(filesystem)
        return self._function(
            self.handles.catchException(bound_handle, self.not_found, self.no_file)
        )

    def as_list(self, array: JavaObject) -> JavaObject:
        """Call ``Arrays.asList`` through a method handle, since Py4J only resolves it for ``Object[]``."""
        return self.each(self.list_of_one(array), self.to_list).get(0)

    def each(self, items: JavaObject, *functions: JavaObject) -> JavaObject:
        results = self.new_list(items)
        for function in functions:
            results.replaceAll(function)
        return results

    def values(self, items: JavaObject, function: JavaObject) -> list:
        """Map ``function`` over ``items`` into a Python list. Java lists of numbers or booleans print as valid JSON."""
        return json.loads(self.each(items, function).toString())

    def _method(self, owner, name: str, descriptor: str) -> JavaObject:
        method_type = self.types.fromMethodDescriptorString(
            descriptor, owner._java_lang_class.getClassLoader()
        )
        return self.handles.publicLookup().findVirtual(
            owner._java_lang_class, name, method_type
        )

    def _function(self, handle: JavaObject) -> JavaObject:
        return self.proxies.asInterfaceInstance(self.operator, handle)


_get_jvm_handles = cache(_JvmHandles)
