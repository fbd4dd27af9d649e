"""Endpoints used by the image collectors."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Sites:
    """Image source endpoints. Pass a custom instance to run the jobs against other hosts."""

    gallery_search: str = "https://www.gallery.example/search/"
    gallery_domain: str = "gallery.example"
    listing_search: str = "https://www.homes.example/homes/"
    stock_api: str = "https://api.stock.example/search/photos"
    album_api: str = "https://api.albums.example/services/rest/"
    catalog_images: str = "http://images.catalog.example/train2017/"


SITES = Sites()
