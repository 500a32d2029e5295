"""Restartable batch jobs: preprocessing, dataset writing, the training feed, table maintenance."""
