"""DataFrame -> DataFrame operators the layers and reports are composed of."""
