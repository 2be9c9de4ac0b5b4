-- Catalog, dataset-page and population request URLs per dataset year, for the default portal.
SELECT DISTINCT dataset_slug, ano,
  'https://dados.saude.example/api/3/action/package_show?id=' || url_encode(dataset_slug) AS catalog_url,
  'https://dados.saude.example/dataset/' || dataset_slug AS page_url,
  'https://dados.saude.example/populacao/values/t/6579/n6/all/v/9324/p/' || ano::VARCHAR AS population_url
FROM catalog_responses
