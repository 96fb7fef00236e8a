SELECT unnest(['Pending', 'Shipped', 'Delivered', 'Cancelled']) AS word
