"""Fault injection for simulating a job crash at a chosen point."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest


@contextmanager
def stopping(
    owner, method: str, when: Callable[..., bool] = lambda *_: True
) -> Iterator[None]:
    """Inject a failure into ``owner.method`` and assert that the block raises it.

    Only calls whose positional arguments satisfy ``when`` fail.
    """
    original = getattr(owner, method)

    def fail_or_delegate(*args, **kwargs):
        if when(*args):
            raise RuntimeError("stopped by the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, fail_or_delegate)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
