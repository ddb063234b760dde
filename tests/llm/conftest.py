def pytest_collection_modifyitems(items) -> None:
    """Tests that need the session to themselves come last, so that they hold up no others."""
    items.sort(key=lambda test: "lose_executors" in test.fixturenames)
