"""Register the shared fixtures for all test packages."""

pytest_plugins = ["tests.support.fixtures"]
