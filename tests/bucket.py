"""A made-up object store over a local folder: objects appear whole, and nothing can be renamed, appended to or written in place."""

from __future__ import annotations

import os

from pyarrow import fs


class _Bucket(fs.FileSystemHandler):
    def __init__(self, root: str):
        self.root, self.files = root, fs.SubTreeFileSystem(root, fs.LocalFileSystem())

    def __eq__(self, other):
        return isinstance(other, _Bucket) and other.root == self.root

    def get_type_name(self):
        return "bucket"

    def normalize_path(self, path):
        return path

    def get_file_info(self, paths):
        return self.files.get_file_info(paths)

    def get_file_info_selector(self, selector):
        return self.files.get_file_info(selector)

    def open_input_stream(self, path):
        return self.files.open_input_stream(path)

    def open_input_file(self, path):
        return self.files.open_input_file(path)

    def open_output_stream(self, path, metadata):
        os.makedirs(os.path.dirname(os.path.join(self.root, path)), exist_ok=True)
        return self.files.open_output_stream(path)

    def _refuse(self, *_):
        raise NotImplementedError("an object store can't do that")

    create_dir = delete_dir = delete_dir_contents = delete_root_dir_contents = delete_file = move = copy_file = open_append_stream = _refuse


def open_bucket(uri: str) -> tuple[fs.FileSystem, str]:
    """``bucket://<path>``: the object that lies at that path of this machine."""
    return fs.PyFileSystem(_Bucket("/")), uri.removeprefix("bucket://").strip("/")
