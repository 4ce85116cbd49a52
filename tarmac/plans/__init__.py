"""The two domains' loads and reports as DataFrame -> DataFrame functions."""
