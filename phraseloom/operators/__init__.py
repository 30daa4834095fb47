"""DataFrame-to-DataFrame transformations that neither reference storage paths nor publish output."""
