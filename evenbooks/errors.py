"""Exceptions that abort a job before it publishes anything."""


class SchemaError(ValueError):
    """A table does not match its declared schema."""


class ControlError(RuntimeError):
    """An integrity control failed, for example because rows or amounts were lost or duplicated."""


class ConcurrentWriteError(RuntimeError):
    """Another job published to the same store while this one was writing."""


class LayerError(RuntimeError):
    """A warehouse layer failed to load; its previously published tables remain current."""

    def __init__(self, layer: str):
        super().__init__(f"loading the {layer} layer failed")
        self.layer = layer
